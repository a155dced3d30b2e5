"""Locate and read pretrained tokenizer files."""

from __future__ import annotations

import os
from pathlib import Path


def read_vocabulary(filename: str, folder: str | None = None) -> bytes:
    """Read a tokenizer file from `folder`, which defaults to the `TOKENIZER_DIR` environment variable.

    The file only needs to exist on the driver; its contents are broadcast to the executors.
    """
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"name the folder that holds {filename}, or set TOKENIZER_DIR")
    return Path(folder, filename).read_bytes()
