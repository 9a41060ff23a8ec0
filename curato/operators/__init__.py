"""DataFrame operators of the curation: each takes and returns DataFrames."""
