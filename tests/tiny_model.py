"""A minimal, hand-encoded ONNX classifier for tests that sums fixed per-token logits."""

import json
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer, models, pre_tokenizers

LABELS = ("Negative", "Neutral", "Positive")
TOKEN_LOGITS = {
    "[PAD]": (0, 0, 0),
    "[UNK]": (0, 0.001, 0),
    "gain": (0, 0, 2),
    "loss": (2, 0, 0),
}

_FLOAT, _INT64 = 1, 7


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )


def _encode_message(*fields: tuple[int, int | str | bytes]) -> bytes:
    """Encode (field number, value) pairs as a protobuf message."""
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += _encode_varint(field_number << 3) + _encode_varint(value)
        else:
            payload = value.encode() if isinstance(value, str) else value
            encoded += (
                _encode_varint(field_number << 3 | 2)
                + _encode_varint(len(payload))
                + payload
            )
    return encoded


def _encode_tensor(name: str, data_type: int, values: np.ndarray) -> bytes:
    dim_fields = [(1, size) for size in values.shape]
    return _encode_message(
        *dim_fields, (2, data_type), (8, name), (9, values.tobytes())
    )


def _encode_value_info(name: str, data_type: int) -> bytes:
    return _encode_message(
        (1, name), (2, _encode_message((1, _encode_message((1, data_type)))))
    )


def write_tiny_model(model_dir: Path) -> str:
    keepdims_attr = _encode_message((1, "keepdims"), (3, 0), (20, 2))
    graph = _encode_message(
        (
            1,
            _encode_message((1, "votes"), (1, "input_ids"), (2, "cast"), (4, "Gather")),
        ),
        (
            1,
            _encode_message(
                (1, "cast"),
                (1, "axes"),
                (2, "logits"),
                (4, "ReduceSum"),
                (5, keepdims_attr),
            ),
        ),
        (2, "word_votes"),
        (
            5,
            _encode_tensor(
                "votes", _FLOAT, np.array(list(TOKEN_LOGITS.values()), np.float32)
            ),
        ),
        (5, _encode_tensor("axes", _INT64, np.array([1], np.int64))),
        (11, _encode_value_info("input_ids", _INT64)),
        (11, _encode_value_info("attention_mask", _INT64)),
        (12, _encode_value_info("logits", _FLOAT)),
    )
    model_dir.mkdir(exist_ok=True)
    (model_dir / "model.onnx").write_bytes(
        _encode_message((1, 8), (7, graph), (8, _encode_message((2, 13))))
    )
    (model_dir / "config.json").write_text(
        json.dumps({"id2label": dict(enumerate(LABELS))})
    )
    tokenizer = Tokenizer(
        models.WordLevel(
            {token: token_id for token_id, token in enumerate(TOKEN_LOGITS)}, "[UNK]"
        )
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.save(str(model_dir / "tokenizer.json"))
    return str(model_dir)
