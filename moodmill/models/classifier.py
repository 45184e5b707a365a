"""The model interface required by the serving jobs."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame


class Classifier(Protocol):
    def classify(self, texts: DataFrame) -> DataFrame:
        """Replace ``text`` with ``logits`` and ``label_id``. Other columns are kept and must include a unique key."""
