"""Writers: raw delimited text lines."""
