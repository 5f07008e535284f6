"""The classifier interface and two implementations.

Jobs take a factory rather than a classifier instance and call it once per task, so the model is
loaded on the executors and is never serialized across the cluster.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from pathlib import Path

import numpy as np
from pyspark import TaskContext

# Takes a batch of texts and returns one label-to-probability mapping per text.
Classifier = Callable[[list[str]], Sequence[Mapping[str, float]]]
ClassifierFactory = Callable[[], Classifier]

MAX_TOKENS = 512

# Maps each supported model input to the tokenizer encoding attribute that supplies it.
_ENCODING_ATTR_BY_INPUT = {
    "input_ids": "ids",
    "attention_mask": "attention_mask",
    "token_type_ids": "type_ids",
}


def letter_count_classifier() -> Classifier:
    """Return a stub classifier for dry runs of a scoring job. It does not measure sentiment.

    Probabilities are multiples of 1/64 derived from the counts of `e` and `t`, so results are
    exact and easy to verify.
    """

    def predict_proba(text: str) -> dict[str, float]:
        positive = text.count("e") % 32 / 64
        negative = text.count("t") % 32 / 64
        return {
            "positive": positive,
            "negative": negative,
            "neutral": 1 - positive - negative,
        }

    return lambda texts: [predict_proba(text) for text in texts]


def make_pretrained_factory(
    model_folder: str, max_tokens: int = MAX_TOKENS
) -> ClassifierFactory:
    """Return a factory for a pretrained ONNX sequence classifier, such as a financial BERT model.

    `model_folder` must contain `model.onnx`, `tokenizer.json` and a `config.json` with `id2label`.
    It must be available on every executor, for example via `spark-submit --archives`.
    """
    return partial(_load_onnx_classifier, model_folder, max_tokens)


def _select_execution_providers(available_providers: Sequence[str]) -> list:
    """Select the GPU Spark assigned to this task, falling back to the first GPU, then the CPU."""
    if "CUDAExecutionProvider" not in available_providers:
        return ["CPUExecutionProvider"]
    task_context = TaskContext.get()
    gpu = task_context.resources().get("gpu") if task_context else None
    cuda_options = {"device_id": int(gpu.addresses[0]) if gpu else 0}
    return [("CUDAExecutionProvider", cuda_options), "CPUExecutionProvider"]


def _load_onnx_classifier(model_folder: str, max_tokens: int) -> Classifier:
    import onnxruntime
    from tokenizers import Tokenizer

    folder = Path(model_folder)
    config = json.loads((folder / "config.json").read_text())
    labels = [
        config["id2label"][str(index)].lower()
        for index in range(len(config["id2label"]))
    ]
    tokenizer = Tokenizer.from_file(str(folder / "tokenizer.json"))
    tokenizer.enable_truncation(max_tokens)
    tokenizer.enable_padding(pad_id=config.get("pad_token_id", 0))

    options = onnxruntime.SessionOptions()
    task_context = TaskContext.get()
    options.intra_op_num_threads = task_context.cpus() if task_context else 0
    providers = _select_execution_providers(onnxruntime.get_available_providers())
    model = onnxruntime.InferenceSession(str(folder / "model.onnx"), options, providers)
    input_attrs = {
        node.name: _ENCODING_ATTR_BY_INPUT[node.name] for node in model.get_inputs()
    }

    def classify(texts: list[str]) -> list[dict[str, float]]:
        encodings = tokenizer.encode_batch(texts)
        input_feed = {
            name: np.array(
                [getattr(encoding, attr) for encoding in encodings], dtype=np.int64
            )
            for name, attr in input_attrs.items()
        }
        logits = model.run(None, input_feed)[0].astype(np.float64)
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return [
            dict(zip(labels, row))
            for row in (exp_logits / exp_logits.sum(axis=1, keepdims=True)).tolist()
        ]

    return classify
