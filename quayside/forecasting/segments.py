"""Cluster suppliers into performance segments for comparison with their assigned tiers."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.models.lineage import read_models
from quayside.sources.scratch import checkpoint

# Direction of each scorecard measure: 1 if higher is better, -1 if lower is better.
MEASURE_SIGNS = {
    "otd_rate": 1,
    "avg_lead_time_days": -1,
    "fill_rate": 1,
    "defect_ppm": -1,
}


def segment_suppliers(
    scorecard: DataFrame, num_segments: int = 4, seed: int = 0
) -> DataFrame:
    """Run k-means on standardised measures, dropping suppliers missing any. Segment 1 is best."""
    suppliers = checkpoint(
        scorecard.select("supplier_id", "tier", *MEASURE_SIGNS).dropna(
            subset=list(MEASURE_SIGNS)
        )
    )
    has_variance = " OR ".join(f"min({name}) < max({name})" for name in MEASURE_SIGNS)
    if not suppliers.selectExpr(has_variance).first()[0]:
        return suppliers.withColumn("segment", F.lit(1))
    vectors = VectorAssembler(
        inputCols=list(MEASURE_SIGNS), outputCol="measures"
    ).transform(suppliers)
    scaler = StandardScaler(withMean=True, inputCol="measures", outputCol="features")
    scaled_df = scaler.fit(vectors).transform(vectors)
    model = KMeans(k=num_segments, seed=seed, tol=0.01).fit(scaled_df)
    centroid_scores = np.array(model.clusterCenters()) @ np.array(
        list(MEASURE_SIGNS.values())
    )
    ranks = (np.argsort(np.argsort(-centroid_scores)) + 1).tolist()
    segment = F.get(F.lit(ranks), "prediction").alias("segment")
    return model.transform(scaled_df).select(*suppliers.columns, segment)


def supplier_segments(spark: SparkSession, location: str) -> DataFrame:
    """Cluster suppliers into four segments by on-time rate, lead time, fill rate and defect rate."""
    return segment_suppliers(*read_models(spark, location, "kpi_supplier_scorecard"))
