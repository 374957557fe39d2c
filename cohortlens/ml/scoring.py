"""Scoring of typed requests with the stored boosted, text and stacked models.

A shuffle-free chain of ``transform`` calls; the same function serves request
batches and each micro-batch of a request stream.
"""

from __future__ import annotations

from pyspark.ml import Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.columns import service_risk_level
from cohortlens.ml.common import StoredPipeline

SCORE_COLUMNS = ("request_id", "boosted_probability", "text_probability", "fusion_probability",
                 "risk_level", "survival_probability")


class RequestScorer:
    """Loads the three stored models once; :meth:`score` applies them to rows."""

    def __init__(self, boosted_path: str, text_path: str, stacker_path: str,
                 feature_list: list[str]):
        self.boosted = StoredPipeline(boosted_path)
        self.text = StoredPipeline(text_path)
        self.stacker = StoredPipeline(stacker_path)
        self.features = list(feature_list)

    @staticmethod
    def _p(model: Transformer, df: DataFrame, out: str) -> DataFrame:
        scored = model.transform(df)
        return scored.select(*df.columns, vector_to_array("probability")[1].alias(out))

    def score(self, valid: DataFrame) -> DataFrame:
        """``request_id`` plus rounded probabilities, risk level and survival."""
        base = valid.select("request_id", *[F.col(c) for c in self.features],
                            F.coalesce("clinical_note", F.lit("")).alias("text"))
        with_b = self._p(self.boosted, base, "p_boosted")
        with_t = self._p(self.text, with_b, "p_text")
        fused = self._p(self.stacker, with_t, "p_fusion")
        return fused.select(
            "request_id", F.round("p_boosted", 4).alias("boosted_probability"),
            F.round("p_text", 4).alias("text_probability"),
            F.round("p_fusion", 4).alias("fusion_probability"),
            service_risk_level("p_fusion").alias("risk_level"),
            F.round(F.lit(1.0) - F.col("p_fusion"), 4).alias("survival_probability"))
