"""Model persistence: a models table and a trees table stored in the same folder."""

import logging
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerowake.anomaly.forest import Model
from aerowake.functions.periods import DAY, period_number
from aerowake.operators.joins import lookup_join
from aerowake.schemas import MODELS_SCHEMA, TREES_SCHEMA
from aerowake.sources.folders import Folder
from aerowake.sources.tables import (
    TABLE_SCHEMAS,
    create_empty_df,
    read_table,
    get_table_path,
)
from aerowake.workspace import materialize, materialize_with_size

# Approximate number of tree nodes loaded and broadcast per block (about 20 typical models).
NODES_PER_BLOCK = 250_000

_MODEL_ORDER_COLUMNS = ("saved_at", "model_id")

_log = logging.getLogger(__name__)


class ModelBlocks(Sequence[list[Model]]):
    """A sequence of lazily loaded blocks of models, ordered oldest first."""

    def __init__(self, forests: DataFrame):
        node_offset = F.sum("size").over(Window.orderBy(*_MODEL_ORDER_COLUMNS)) - F.col(
            "size"
        )
        node_counts = forests.groupBy(*_MODEL_ORDER_COLUMNS).agg(
            F.sum(F.size("nodes")).alias("size")
        )
        block = F.floor(node_offset / NODES_PER_BLOCK).alias("block")
        self._forests = forests
        self._index = materialize(node_counts.select("model_id", block))
        self._blocks = sorted(self._index.agg(F.collect_set("block")).first()[0])

    def __len__(self) -> int:
        return len(self._blocks)

    def __getitem__(self, index: int) -> list[Model]:
        model_ids = self._index.filter(F.col("block") == self._blocks[index])
        trees = self._forests.join(model_ids, "model_id", "semi").toArrow()
        return Model.all_from_tree_rows(
            trees.sort_by([(name, "ascending") for name in _MODEL_ORDER_COLUMNS])
        )


class ModelStore:
    """Reads and writes the models in a folder, scoped to all traffic or one ``country``'s fleet.

    Only complete models are visible, meaning those present in both the models and trees tables.
    """

    def __init__(self, spark: SparkSession, folder: str, country: str | None = None):
        self._spark = spark
        self._folder = folder
        self._country = country

    def is_empty(self) -> bool:
        """Return whether the store has no complete model."""
        return self.forests().isEmpty()

    def current(self, default: Model | None = None) -> Model | None:
        """Return the latest complete model, or ``default``. Log a warning if neither exists."""
        latest_model = (
            self._complete().orderBy(*map(F.desc, _MODEL_ORDER_COLUMNS)).limit(1)
        )
        trees = self._table("stored_trees").join(latest_model, "model_id").toArrow()
        if trees.num_rows:
            return Model.from_tree_rows(trees)
        if default is None:
            _log.warning(
                "no complete model in %s; train one to enable scoring", self._folder
            )
        return default

    def required(self) -> Model:
        """Return the current model, or raise ``LookupError`` if there is none."""
        model = self.current()
        if model is None:
            raise LookupError(f"no complete model in {self._folder}")
        return model

    def __iter__(self) -> Iterator[Model]:
        """Iterate over all complete models, oldest first."""
        return (model for block in ModelBlocks(self.forests()) for model in block)

    def forests(self) -> DataFrame:
        """Return one row per tree of each complete model, joined with the model's metadata."""
        return self._table("stored_trees").join(self._own(), "model_id")

    def with_model_in_force(self, df: DataFrame, timestamp_column: str) -> DataFrame:
        """Add the ``model_id`` active as of ``timestamp_column``, or null before the first model.

        The as-of join is bucketed by day, so each row is compared only with the models active on
        that day, regardless of the total number of models.
        """
        saved_models = self._complete().filter(F.col("saved_at").isNotNull())
        replaced_at = F.coalesce(
            F.lead("saved_at").over(Window.orderBy(*_MODEL_ORDER_COLUMNS)), "saved_at"
        )
        models_by_day = materialize_with_size(
            saved_models.withColumn(
                "days", F.sequence(_day(F.col("saved_at")), _day(replaced_at))
            )
            .select(
                F.explode("days").alias("_day"),
                F.struct(*_MODEL_ORDER_COLUMNS).alias("save"),
            )
            .groupBy("_day")
            .agg(F.collect_list("save").alias("_saves"))
        )
        last_day = models_by_day.frame.agg(F.max("_day")).first()[0]
        keyed_df = df.withColumn(
            "_day", F.least(_day(F.col(timestamp_column)), F.lit(last_day))
        )
        active_model = F.array_max(
            F.filter("_saves", lambda model: model.saved_at <= F.col(timestamp_column))
        )
        joined_df = lookup_join(keyed_df, models_by_day, ["_day"])
        return joined_df.select(*df.columns, active_model.model_id.alias("model_id"))

    def save(self, model: Model) -> None:
        """Append a model to the store."""
        metadata = {
            name: [value] for name, value in vars(model).items() if name != "trees"
        }
        metadata["model_country"] = pa.array([self._country], pa.string())
        model_ids = [model.model_id] * len(model.trees)
        trees = {
            "tree_id": range(len(model_ids)),
            "model_id": model_ids,
            "nodes": model.trees,
        }
        self.save_all(
            self._spark.createDataFrame(pa.table(metadata), MODELS_SCHEMA).coalesce(1),
            self._spark.createDataFrame(pa.table(trees), TREES_SCHEMA).coalesce(1),
        )

    def save_all(self, models: DataFrame, trees: DataFrame) -> None:
        """Append models with new IDs. Trees are written first so partial saves are never visible."""
        trees.write.mode("append").parquet(get_table_path(self._folder, "stored_trees"))
        models.write.mode("append").parquet(
            get_table_path(self._folder, "stored_models")
        )

    def _table(self, name: str) -> DataFrame:
        if Folder(self._spark, get_table_path(self._folder, name)).exists():
            return read_table(self._spark, self._folder, name)
        return create_empty_df(self._spark, TABLE_SCHEMAS[name])

    def _own(self) -> DataFrame:
        return self._table("stored_models").filter(
            F.col("model_country").eqNullSafe(self._country)
        )

    def _complete(self) -> DataFrame:
        return self._own().join(self._table("stored_trees"), "model_id", "semi")


def _day(timestamp: Column) -> Column:
    return period_number(F.unix_seconds(timestamp), DAY)
