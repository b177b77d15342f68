"""DataFrame -> DataFrame transforms: decoding and parsing, quality checks, enrichment,
windows, rankings, offset gaps, sketches and the flag model. None of them triggers an
action, and the stateless ones run unchanged on batch and streaming DataFrames."""
