"""DataFrame-to-DataFrame operators.  They take and return DataFrames, work
on batch and streaming input alike where their semantics allow, and do no
I/O of their own."""
