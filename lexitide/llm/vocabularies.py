"""Locate the files of public tokenizers. They are read on the driver and sent to the executors."""

import os
from pathlib import Path


def tokenizer_file(name: str, directory: str | None = None) -> Path:
    """Return the path of a file in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)
