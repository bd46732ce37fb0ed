import random
import re

from gamelake.llm.secrets import MASK, SCOPE, find_secrets, redact_secrets

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
PLAIN = {"access": re.compile(r"AKIA[A-Z0-9]+"), "hex": re.compile(r"[0-9a-f]+"),
         "login": re.compile(r"""\b(?:user(?:name|_?id)?|login|client_?id|account)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,}""", re.I | re.A),
         "key": re.compile(r"(?<![A-Za-z0-9/+=])[A-Za-z0-9/+]{40}(?![A-Za-z0-9/+=])"),
         "endpoint": re.compile(r"""[A-Za-z][A-Za-z0-9+.:-]{1,30}://[^\s"'<>]+""", re.A)}
LEAST = {"access": 20, "hex": 24}
ORDER = ["assign", "access", "hex", "login", "key", "endpoint"]


def brute(text):
    found = [("assign", m.start(), m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    for kind, pattern in PLAIN.items():
        found += [(kind, m.start(), m.end()) for m in pattern.finditer(text) if len(m[0]) >= LEAST.get(kind, 0)]
    near = lambda start, kinds: any(k in kinds and abs(s - start) <= SCOPE for k, s, _ in found)
    identified = lambda s: near(s, ("access", "login"))
    secret = lambda s: near(s, ("assign", "hex", "key"))
    keep = {"key": identified, "login": secret, "endpoint": lambda s: identified(s) and secret(s)}
    return sorted((s, ORDER.index(k), k, e) for k, s, e in found if k not in keep or keep[k](s))


def texts():
    """Made-up credentials, whole and broken, in made-up prose."""
    rng = random.Random(2)
    parts = ["password=hunter2x", "Token : 'abc", "secret=token: abcdefgh", 'API_KEY="Zm9v+/=="', "AKIA" + "Q7" * 8, "AKIAQQ", "deadbeef" * 3,
             "deadbeef" * 2, "user=anna", "login: bob", "k/" * 20, "k" * 41, "db://host.example/x", "é🙂ü", "AKIAAKIA" + "Z" * 14,
             "passwd\n=x12345", "ſecret=abcdefg", "words " * 20, "more text. " * 60, "0123456789abcdef" * 3]
    made = [" ".join(rng.choice(parts) for _ in range(rng.randint(1, 12))) for _ in range(200)]
    return [None, "", "plain", "user=anna alone", "see http://a.example", *parts, *made, made[0], " ".join(parts * 40)]


def test_same_as_plain_matching_and_linking(spark):
    rows = [(i if i % 50 else None, t, "clash") for i, t in enumerate(texts())]
    rows += rows[10:12]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kind string").repartition(3)
    got = {}
    for r in find_secrets(docs).collect():
        got.setdefault(r.doc_id, []).append((r.copies, [(s.start, s["rank"] - 1, s.kind, s.end) for s in r.spans]))
    for key in {r[0] for r in rows}:
        own = [t or "" for k, t, _ in rows if k == key]
        assert sorted(got[key]) == sorted((own.count(t), brute(t)) for t in set(own))


def test_redaction_masks_only_secrets(spark):
    rows = [(i, t, "clash") for i, t in enumerate(texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    clean = redact_secrets(docs)
    assert clean.columns == docs.columns
    got = {r.doc_id: r.text for r in clean.collect()}
    for i, text, _ in rows:
        want, at = "", 0
        for start, _, _, end in brute(text or ""):
            if start >= at:
                want += text[at:start] + MASK
            at = max(at, end)
        assert got[i] == (None if text is None else want + text[at:])


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert find_secrets(docs).count() == 0 and redact_secrets(docs).count() == 0
