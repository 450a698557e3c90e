"""Read the vocabulary files of public tokenizers."""

import base64
import os
from pathlib import Path

# Vocabularies are sent to every executor. The largest public ones are a tenth of this limit.
MAX_FILE_BYTES = 64 * 1024 * 1024


def read_ranks(filename: str, folder: str | None = None) -> dict[bytes, int]:
    """Read token ranks from a `.tiktoken` file in `folder` (default: $TOKENIZER_DIR)."""
    path = Path(folder or os.environ["TOKENIZER_DIR"], filename)
    if path.stat().st_size > MAX_FILE_BYTES:
        raise ValueError(f"{path} is too large for a vocabulary")
    lines = (line.partition(b" ") for line in path.read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, _, rank in lines}
