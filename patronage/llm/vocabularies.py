"""Tokenizer file locations. Files are read once and shipped with the job, so executors need no local copy."""

from __future__ import annotations

import os
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
BYTE_BPE_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_FILE = "piece_bpe_32k.model"


def resolve_vocabulary_path(filename: str, directory: str | None = None) -> Path:
    """Return the path to ``filename`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise ValueError(
            f"give the folder that holds {filename}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return Path(directory, filename)
