"""Scoring records on the executors, with one model or with a model per record."""

from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from aerowake.anomaly.forest import Forest, Model
from aerowake.functions.periods import utc_text
from aerowake.functions.rules import violates_any_rule
from aerowake.functions.validity import is_trainable
from aerowake.operators.cleaning import fill_missing_features
from aerowake.operators.joins import lookup_join
from aerowake.schemas import FEATURES, SCORED_SCHEMA, column_names
from aerowake.workspace import Measured, materialize_with_size

# Target number of records per task when the models are too large to broadcast.
RECORDS_PER_SHARD = 500_000

_Kernel = Callable[[Forest, np.ndarray], pa.Array]


def with_anomaly_score(flights: DataFrame, model: Model | None) -> DataFrame:
    """Add ``mean_path``, ``anomaly_score`` and ``is_anomaly``. Return no rows without a model.

    Null and NaN features are scored as 0; the input columns are unchanged.
    """

    def score(forest: Forest, features: np.ndarray) -> pa.Array:
        mean_path = forest.mean_path(features)
        return _to_struct_array(
            mean_path=mean_path, anomaly_score=forest.anomaly_score(mean_path)
        )

    return _with_anomaly_flag(
        _with_model_outputs(
            flights, model, score, "mean_path double, anomaly_score double"
        )
    )


def with_flags(flights: DataFrame, model: Model | None) -> DataFrame:
    """Add the model's score and flag, and ``rule_based_anomaly``."""
    return with_anomaly_score(flights, model).withColumn(
        "rule_based_anomaly", violates_any_rule()
    )


def build_scored_records(
    flights: DataFrame,
    model: Model | None,
    ids: Sequence[str],
    airborne_only: bool = False,
) -> DataFrame:
    """Build the scored output from timestamped flights: ``ids``, imputed features and both flags.

    With ``airborne_only``, only complete airborne records get a score, matching the training
    data. Other records are kept with a null score and can be flagged only by the rules.
    """
    flagged = with_flags(flights, model)
    if airborne_only:
        score = F.when(is_trainable(), F.col("anomaly_score"))
        overrides = {"anomaly_score": score, "is_anomaly": (score < 0).eqNullSafe(True)}
        flagged = flagged.withColumns(overrides)
    return (
        fill_missing_features(flagged)
        .withColumn("processing_time", utc_text("processing_time"))
        .select(*ids, *column_names(SCORED_SCHEMA)[1:])
    )


def summarize_scores(
    flights: DataFrame,
    models: Sequence[Model],
    summarize: Callable[[np.ndarray], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Score records with several models in one pass, and ``summarize`` each batch's scores.

    The score matrix has shape (models, records).
    """
    broadcast_models = _BroadcastModels(flights.sparkSession, models)
    model_ids = [model.model_id for model in models]

    def isolation_forests(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterable[pa.RecordBatch]:
        for batch in filter(len, batches):
            features, forests = _to_feature_matrix(batch.columns), map(
                broadcast_models.forest, model_ids
            )
            scores = [
                forest.anomaly_score(forest.mean_path(features)) for forest in forests
            ]
            yield from summarize(np.stack(scores))

    return flights.select(*FEATURES).mapInArrow(isolation_forests, schema)


def explained_anomalies(flights: DataFrame, model: Model | None) -> DataFrame:
    """Return the records the model flags, with their ``anomaly_score`` and feature attribution.

    ``top_feature`` is the most common last-split feature; ``isolating_trees`` is its tree count.
    """

    def explain(forest: Forest, features: np.ndarray) -> pa.Array:
        scores = forest.anomaly_score(forest.mean_path(features))
        votes = np.zeros(features.shape, np.int32)
        votes[scores < 0] = forest.isolating_trees(features[scores < 0])
        return _to_struct_array(
            anomaly_score=scores,
            top_feature=pa.array(FEATURES).take(votes.argmax(axis=1)),
            isolating_trees=votes.max(axis=1),
        )

    output_schema = "anomaly_score double, top_feature string, isolating_trees int"
    return _with_model_outputs(flights, model, explain, output_schema).filter(
        F.col("anomaly_score") < 0
    )


def score_by_model(flights: DataFrame, forests: DataFrame | Measured) -> DataFrame:
    """Score each record with the model matching its ``model_id``; unmatched records get null.

    ``forests`` has one row per tree, with the model-level columns, and is broadcast if small.
    Otherwise, each model's records are sharded and the model is replicated to each shard.
    """
    forests = (
        forests if isinstance(forests, Measured) else materialize_with_size(forests)
    )
    score_fn = _score_broadcast if forests.is_small else _score_sharded
    return _with_anomaly_flag(score_fn(flights, forests.frame))


class _BroadcastModels:
    """Broadcast models, each lazily compiled to a ``Forest`` and cached on first use in a task."""

    def __init__(self, spark: SparkSession, models: Iterable[Model]):
        self._models = spark.sparkContext.broadcast(
            {m.model_id: vars(m) for m in models}
        )
        self._prepared: dict[int, Forest] = {}

    def forest(self, model_id: int | None) -> Forest | None:
        if model_id not in self._prepared and model_id in self._models.value:
            self._prepared[model_id] = Forest(Model(**self._models.value[model_id]))
        return self._prepared.get(model_id)


def _with_model_outputs(
    flights: DataFrame, model: Model | None, compute: _Kernel, output_schema: str
) -> DataFrame:
    if model is None:
        flights = flights.limit(0)
        result = F.lit(None).cast(f"struct<{output_schema}>")
    else:
        result = _apply_model_udf(flights.sparkSession, model, compute, output_schema)
    return flights.withColumn("_result", result).select(*flights.columns, "_result.*")


def _apply_model_udf(
    spark: SparkSession, model: Model, compute: _Kernel, result_type: str
) -> Column:
    broadcast_models = _BroadcastModels(spark, [model])
    model_id = model.model_id

    @F.arrow_udf(result_type)
    def isolation_forest(*features: pa.Array) -> pa.Array:
        return compute(broadcast_models.forest(model_id), _to_feature_matrix(features))

    # Mark the UDF nondeterministic so a filter on its result doesn't make Spark evaluate it twice.
    return isolation_forest.asNondeterministic()(*FEATURES)


def _score_broadcast(flights: DataFrame, forests: DataFrame) -> DataFrame:
    broadcast_models = _BroadcastModels(
        flights.sparkSession, Model.all_from_tree_rows(forests.toArrow())
    )

    @F.arrow_udf("double")
    def isolation_forests(*columns: pa.Array) -> pa.Array:
        model_ids = columns[0]
        features = _to_feature_matrix(columns[1:])
        scores = np.full(len(features), np.nan)
        for model_id in model_ids.unique():
            if forest := broadcast_models.forest(model_id.as_py()):
                row_idx = pc.indices_nonzero(pc.equal(model_ids, model_id)).to_numpy()
                scores[row_idx] = forest.anomaly_score(
                    forest.mean_path(features[row_idx])
                )
        return pa.array(scores, mask=np.isnan(scores))

    return flights.withColumn("anomaly_score", isolation_forests("model_id", *FEATURES))


def _score_sharded(flights: DataFrame, forests: DataFrame) -> DataFrame:
    shard_count = F.ceil(F.count("*") / RECORDS_PER_SHARD).cast("int")
    shards_per_model = materialize_with_size(
        flights.groupBy("model_id").agg(shard_count.alias("_shards"))
    )
    records = lookup_join(flights, shards_per_model, ["model_id"], "inner").select(
        *flights.columns, F.pmod(F.hash(*flights.columns), "_shards").alias("_shard")
    )
    replicated_forests = lookup_join(
        forests, shards_per_model, ["model_id"], "inner"
    ).select(
        *(F.col(name).alias(name) for name in forests.columns),
        F.explode(F.sequence(F.lit(0), F.col("_shards") - 1)).alias("_shard"),
    )
    schema = StructType([*flights.schema, StructField("anomaly_score", DoubleType())])
    utc_schema = to_arrow_schema(schema)

    def score_shard(shard: pa.Table, trees: pa.Table) -> pa.Table:
        scores = pa.nulls(shard.num_rows, pa.float64())
        if trees.num_rows:
            forest = Forest(Model.from_tree_rows(trees))
            mean_path = forest.mean_path(
                _to_feature_matrix(shard.select(FEATURES).columns)
            )
            scores = pa.array(forest.anomaly_score(mean_path))
        # Timestamps arrive in the session time zone but must be returned in UTC.
        return (
            shard.drop_columns("_shard")
            .append_column("anomaly_score", scores)
            .cast(utc_schema)
        )

    keys = ("model_id", "_shard")
    scored = (
        records.groupBy(*keys)
        .cogroup(replicated_forests.groupBy(*keys))
        .applyInArrow(score_shard, schema)
    )
    return scored.unionByName(
        flights.filter(F.col("model_id").isNull()), allowMissingColumns=True
    )


def _with_anomaly_flag(scored: DataFrame) -> DataFrame:
    return scored.withColumn("is_anomaly", F.col("anomaly_score") < 0)


def _to_feature_matrix(features: Sequence[pa.Array]) -> np.ndarray:
    matrix = np.stack([column.to_numpy(zero_copy_only=False) for column in features]).T
    matrix[np.isnan(matrix)] = 0
    return matrix


def _to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.record_batch(fields).to_struct_array()
