"""Task code is pickled by value, so executors do not need the package installed."""

from __future__ import annotations

import io
import pickle

import pytest
from pyspark import cloudpickle

from ordermart.llm import language_id, simhash, substring_dedup
from ordermart.llm.byte_bpe import Codec
from ordermart.llm.de_bruijn import DeBruijnGraph

TASK_CODE = [
    Codec,
    DeBruijnGraph,
    language_id._count_ngrams,
    language_id._classify_texts,
    simhash._fingerprint,
    simhash._with_keys,
    substring_dedup._remove_spans_from_text,
]


class PackageBlockingUnpickler(pickle.Unpickler):
    def find_class(self, module: str, name: str):
        assert not module.startswith(
            "ordermart"
        ), f"{module}.{name} would have to be installed"
        return super().find_class(module, name)


@pytest.mark.parametrize("code", TASK_CODE)
def test_task_code_unpickles_without_package_installed(code):
    PackageBlockingUnpickler(io.BytesIO(cloudpickle.dumps(code))).load()
