"""Inputs for corpus preparation: Parquet tables in a single folder and public tokenizer files."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from matchform.sources.folders import join_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``folder``. It may be a single file or a directory."""
    return spark.read.parquet(join_path(folder, f"{name}.parquet"))


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """Return the path to ``name`` in ``folder``, which defaults to ``$TOKENIZER_DIR``.

    Only the driver reads the file; executors receive its contents.
    """
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise FileNotFoundError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return Path(folder, name)
