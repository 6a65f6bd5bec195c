"""Path resolution for tokenizer files."""

import os
from pathlib import Path


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> Path:
    """Return the path to ``filename`` in ``directory``, which defaults to ``$TOKENIZER_DIR``.

    The file is read on the driver and broadcast, so executors do not need a local copy.
    """
    return Path(directory or os.environ["TOKENIZER_DIR"], filename)
