"""Train and save the autoregressive network once, then load it for batch forecasting."""

import json
from bisect import bisect_left
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, posexplode_outer

from quotemill.functions.arrays import create_local_df
from quotemill.functions.clock import bucket_number, bucket_time
from quotemill.models import autoregressive
from quotemill.models.autoregressive import QUANTILES, AutoregressiveConfig
from quotemill.models.histories import price_histories
from quotemill.models.network import Network
from quotemill.operators.backtest import Folds
from quotemill.operators.panel import CleaningConfig
from quotemill.schemas import DOUBLE, INT, LONG, QUOTE_KEY, TIMESTAMP, record
from quotemill.sources.files import Folder
from quotemill.sources.table import Table

FORECAST_SCHEMA = record(
    record(item_id=LONG, origin=TIMESTAMP, step=INT, datetime=TIMESTAMP),
    record(**dict.fromkeys(QUANTILES, DOUBLE)),
    actual=DOUBLE,
)


@dataclass(frozen=True)
class PriceModel:
    """A trained network with its hyperparameters, cleaning config and last training hour."""

    network: Network
    settings: AutoregressiveConfig
    rules: CleaningConfig
    last_hour: int

    @classmethod
    def train(
        cls,
        folds: Folds,
        cleaning_config: CleaningConfig,
        model_config: AutoregressiveConfig = AutoregressiveConfig(),
    ) -> "PriceModel":
        """Train on the full panel, which must not be empty."""
        network = autoregressive.train_network(
            price_histories(folds), len(folds.hours), model_config
        )
        return cls(network, model_config, cleaning_config, folds.hours[-1])

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PriceModel | None":
        """Load the latest model version from ``path``, or return ``None`` if there is none."""
        folder = Folder(spark, path)
        if not (version_files := _list_versions(folder)):
            return None
        payload = json.loads(folder.read_text(version_files[-1]))
        network = Network(
            payload["network"]["widths"], np.array(payload["network"]["weights"])
        )
        model_config = AutoregressiveConfig(**payload["settings"])
        cleaning_config = CleaningConfig(**payload["rules"])
        return cls(network, model_config, cleaning_config, payload["last_hour"])

    def save(self, spark: SparkSession, path: str) -> None:
        """Atomically write the model to a single JSON file as the next version under ``path``."""
        folder = Folder(spark, path)
        model_json = json.dumps(asdict(self), default=np.ndarray.tolist)
        folder.publish_text(f"{len(_list_versions(folder)) + 1:08d}.json", model_json)

    def origins(self, folds: Folds) -> list[int]:
        """Return the forecast origins in hours since the epoch.

        Origins start right after the training data and are one horizon apart. The first bucket
        after the end of the panel is also included.
        """
        if not folds.hours:
            return []
        bucket_hours = self.rules.n_hours
        start = self.last_hour + bucket_hours
        end = folds.hours[-1] + bucket_hours
        return sorted(
            {start, *range(start, end, bucket_hours * folds.sizes.horizon), end}
        )

    def forecast(self, folds: Folds) -> DataFrame:
        """Forecast every item from each origin, and join actual prices where available."""
        origins = self.origins(folds)
        horizon = folds.sizes.horizon
        origin_steps = [(origin, step) for origin in origins for step in range(horizon)]
        schema = record(position=INT, hour=LONG, step=INT)
        lookup_rows = [
            (position, *origin_step)
            for position, origin_step in enumerate(origin_steps)
        ]
        position_lookup = create_local_df(
            folds.panel.sparkSession, schema, lookup_rows
        ).withColumns(
            {
                "origin": bucket_time(col("hour")),
                "datetime": bucket_time(col("hour") + col("step") * self.rules.n_hours),
            }
        )
        cutoffs = [bisect_left(folds.hours, origin) for origin in origins]
        quantiles = autoregressive.forecast_quantiles(
            self.network, self.settings, cutoffs, horizon
        )
        forecasts = (
            price_histories(folds)
            .select(
                "item_id", posexplode_outer(quantiles).alias("position", "forecast")
            )
            .join(broadcast(position_lookup), "position")
            .join(
                folds.panel.select(*QUOTE_KEY, col("price").alias("actual")),
                QUOTE_KEY,
                "left",
            )
        )
        return autoregressive.with_quantile_columns(forecasts).select(
            FORECAST_SCHEMA.names
        )

    def publish_forecasts(self, folds: Folds, path: str) -> DataFrame:
        """Write :meth:`forecast` output, replacing rows with the same origins, and read it back."""
        table = Table(folds.panel.sparkSession, path, FORECAST_SCHEMA)
        is_current_origin = bucket_number("origin").isin(self.origins(folds))
        table.overwrite(
            table.read().where(~is_current_origin).union(self.forecast(folds))
        )
        return table.read().where(is_current_origin)


def _list_versions(folder: Folder) -> list[str]:
    return [name for name in folder.names() if name.endswith(".json")]
