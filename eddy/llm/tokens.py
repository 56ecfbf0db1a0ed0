"""Token counts of documents."""

from __future__ import annotations

from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.llm.frames import with_results
from eddy.llm.transducer import TokenTransducer
from eddy.session import ship_package


@lru_cache(maxsize=1)
def transducer(path: str) -> TokenTransducer:
    """The tokenizer of a file, compiled once for each Python worker."""
    return TokenTransducer(path)


def token_counts(docs: DataFrame, tokenizer: str, limit: int = 1024, text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_bytes`` (UTF-8), ``n_tokens`` of the whole text, and
    ``over_limit``, true for more than ``limit`` tokens.

    A null text counts as empty, with no tokens. Columns with the names of
    results are replaced. ``tokenizer`` is the path of a byte-level BPE
    ``.json`` file that every executor can open. One scan, no shuffle.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf("bigint")
    def count(texts: pd.Series) -> pd.Series:
        return pd.Series(transducer(tokenizer).count(texts.tolist()))

    text = F.coalesce(F.col(text_col), F.lit(""))
    counted = docs.select(*with_results(docs, {"n_bytes": F.octet_length(text).cast("bigint"), "n_tokens": count(text)}))
    return counted.select(*with_results(counted, {"over_limit": F.col("n_tokens") > limit}))
