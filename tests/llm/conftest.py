import os

import pytest

from wardflow.llm.pieces import PieceModel


@pytest.fixture(scope="session")
def docs(table):
    """Return a DataFrame factory for (doc_id, text) pairs or plain texts with sequential IDs."""

    def build(rows):
        pairs = (
            row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)
        )
        return table(
            "doc_id bigint, text string", (dict(doc_id=i, text=t) for i, t in pairs)
        )

    return build


@pytest.fixture(scope="session")
def piece_model() -> PieceModel:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip(
            "set TOKENIZER_DIR to the folder that holds the SentencePiece model"
        )
    return PieceModel.load()
