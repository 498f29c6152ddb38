"""Adapters for pretrained transformers: a ``tokenizer.json`` file and networks exported to ONNX.

They need the optional packages ``tokenizers`` and ``onnxruntime``. Each holds only a path, which must
be valid on every machine: a shared mount, or the name of a file sent with ``spark-submit --files``.
"""

import hashlib
import os
from collections.abc import Sequence
from functools import cached_property

import numpy as np
from pyspark import SparkFiles

from clausemill.functions.batches import build_model_inputs
from clausemill.functions.vectors import DIMENSIONS
from clausemill.models.interfaces import SpecialIds, Tokenizer, Tokens, fingerprint


class _LazyModel:
    def __init__(self, path: str):
        self.path = str(path)

    @cached_property
    def name(self) -> str:
        """A fingerprint of the file's content and the model's settings, independent of the file's path."""
        with open(self._local_path(), "rb") as file:
            content_hash = hashlib.file_digest(file, "sha256").digest()
        settings = sorted(
            (key, getattr(value, "name", value))
            for key, value in self.__getstate__().items()
        )
        return fingerprint(
            self,
            content_hash,
            [setting for setting in settings if setting[0] != "path"],
        )

    def __getstate__(self) -> dict:
        return {name: value for name, value in vars(self).items() if name != "_loaded"}

    def _local_path(self) -> str:
        return self.path if os.path.exists(self.path) else SparkFiles.get(self.path)


class SubwordTokenizer(_LazyModel):
    def __init__(self, path: str, special: SpecialIds):
        super().__init__(path)
        self.special = special

    @cached_property
    def _loaded(self):
        import tokenizers

        tokenizer = tokenizers.Tokenizer.from_file(self._local_path())
        tokenizer.no_truncation()
        tokenizer.no_padding()
        # Encode special-token strings in a contract as plain text, so they cannot act as delimiters.
        tokenizer.encode_special_tokens = True
        return tokenizer

    def ids(self, texts: Sequence[str]) -> list[list[int]]:
        return [
            self._loaded.encode(text, add_special_tokens=False).ids for text in texts
        ]

    def tokens(self, texts: Sequence[str]) -> list[Tokens]:
        encodings = (
            self._loaded.encode(text, add_special_tokens=False) for text in texts
        )
        return [
            Tokens(encoding.ids, *np.array(encoding.offsets, np.int32).reshape(-1, 2).T)
            for encoding in encodings
        ]


class _OnnxNetwork(_LazyModel):
    @cached_property
    def _loaded(self):
        import onnxruntime

        options = onnxruntime.SessionOptions()
        # Spark sets this variable to the number of cores per task.
        options.intra_op_num_threads = int(os.environ.get("OMP_NUM_THREADS", "1"))
        available = onnxruntime.get_available_providers()
        providers = [
            name
            for name in ("CUDAExecutionProvider", "CPUExecutionProvider")
            if name in available
        ]
        return onnxruntime.InferenceSession(self._local_path(), options, providers)

    def _run(
        self,
        input_ids: np.ndarray,
        attention_mask: np.ndarray,
        segment_ids: np.ndarray | int = 0,
    ) -> list:
        """Run inference, passing whichever of the three standard inputs the network declares."""
        token_type_ids = attention_mask * segment_ids
        inputs = {
            "input_ids": input_ids,
            "attention_mask": attention_mask,
            "token_type_ids": token_type_ids,
        }
        return self._loaded.run(
            None, {spec.name: inputs[spec.name] for spec in self._loaded.get_inputs()}
        )


class OnnxClassifier(_OnnxNetwork):
    """A network whose first output has one logit per label."""

    def __init__(self, path: str, labels: Sequence[str]):
        super().__init__(path)
        self.labels = list(labels)

    def logits(self, input_ids: np.ndarray, attention_mask: np.ndarray) -> np.ndarray:
        return self._run(input_ids, attention_mask)[0]


class OnnxSpanModel(_OnnxNetwork):
    """A network whose first two outputs are start and end logits."""

    def __init__(self, path: str, special: SpecialIds):
        super().__init__(path)
        self.special = special

    def logits(
        self, input_ids: np.ndarray, attention_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        question_ends = (input_ids == self.special.separator).argmax(
            axis=1, keepdims=True
        )
        return tuple(
            self._run(
                input_ids, attention_mask, np.arange(input_ids.shape[1]) > question_ends
            )[:2]
        )


class OnnxEncoder(_OnnxNetwork):
    """A sentence encoder that mean-pools the network's hidden states and L2-normalises the result.

    Texts longer than ``length`` tokens are split into chunks to avoid truncation.
    """

    def __init__(
        self,
        path: str,
        tokenizer: Tokenizer,
        dimensions: int = DIMENSIONS,
        length: int = 256,
    ):
        super().__init__(path)
        self.tokenizer = tokenizer
        self.dimensions = dimensions
        self.length = length

    def encode(self, texts: Sequence[str]) -> np.ndarray:
        chunk_size = self.length - 2
        sums = np.zeros((len(texts), self.dimensions))
        chunks = [
            (row, ids[start : start + chunk_size])
            for row, ids in enumerate(self.tokenizer.ids(texts))
            for start in range(0, len(ids), chunk_size)
        ]
        for batch_start in range(0, len(chunks), len(texts)):
            rows, sequences = zip(*chunks[batch_start : batch_start + len(texts)])
            input_ids, mask = build_model_inputs(sequences, self.tokenizer.special)
            np.add.at(
                sums,
                list(rows),
                (self._run(input_ids, mask)[0] * mask[..., None]).sum(axis=1),
            )
        return sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
