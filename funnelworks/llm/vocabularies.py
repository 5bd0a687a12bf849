"""Locate tokenizer vocabulary files."""

import os

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def get_vocabulary_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to `$TOKENIZER_DIR`.

    Each executor opens the file itself, so it must exist at the same path on every node.
    """
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise ValueError(
            f"name the folder that holds {filename}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return os.path.join(directory, filename)
