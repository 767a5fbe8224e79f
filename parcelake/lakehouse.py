"""Where the layers are stored, as the session's ``spark.parcelake.*`` settings say."""

import logging
from collections.abc import Mapping

from pyspark.sql import SparkSession

from parcelake.scratch import new_scratch_folder
from parcelake.sources.database import Database
from parcelake.sources.zones import CsvZone, ParquetZone

log = logging.getLogger(__name__)

SETTINGS_PREFIX = "spark.parcelake."


class Lakehouse:
    """The storage zones and warehouse. ``overrides`` take precedence over session settings.

    An empty value unsets a setting.

    ``root``
        The parent path of all zones. If unset, each job gets a new directory under
        ``spark.checkpoint.dir``, so a trial run never overwrites a live table.
    ``raw.root``, ``silver.root``, ``gold.root``, ``quarantine.root``, ``models.root``
        The root path of an individual zone, such as a bucket.
    ``jdbc.url``, ``jdbc.user``, ``jdbc.password``, ``jdbc.<option>``
        A database that stores the star schema instead of the gold zone.
    ``strict``
        Whether a malformed value fails a load (the default) or becomes null.
    ``deduplicate``
        Whether to drop duplicate rows when loading silver. Defaults to false.
    """

    def __init__(self, spark: SparkSession, overrides: Mapping[str, str] | None = None):
        settings = {
            **_get_settings_with_prefix(SETTINGS_PREFIX, spark.conf.getAll),
            **(overrides or {}),
        }
        settings = {name: value for name, value in settings.items() if value != ""}
        root = (settings.get("root") or new_scratch_folder(spark, "trial")).rstrip("/")
        log.info("Zones without a root of their own lie under %s", root)

        def get_zone_root(zone: str) -> str:
            return settings.get(f"{zone}.root") or f"{root}/{zone}"

        self.spark = spark
        self.raw = CsvZone(spark, get_zone_root("raw"))
        self.silver = ParquetZone(spark, get_zone_root("silver"))
        self.gold = ParquetZone(spark, get_zone_root("gold"))
        self.quarantine = ParquetZone(spark, get_zone_root("quarantine"))
        self.models = ParquetZone(spark, get_zone_root("models"))
        jdbc_options = _get_settings_with_prefix("jdbc.", settings)
        self.warehouse = Database(spark, jdbc_options) if jdbc_options else self.gold
        self.strict = _parse_bool_setting(settings, "strict", default=True)
        self.deduplicate = _parse_bool_setting(settings, "deduplicate", default=False)

    @classmethod
    def apart(cls, spark: SparkSession) -> "Lakehouse":
        """Create an empty, isolated lakehouse, ignoring the session's root and JDBC settings."""
        settings = _get_settings_with_prefix(SETTINGS_PREFIX, spark.conf.getAll)
        storage_keys = [
            key for key in settings if key.endswith("root") or key.startswith("jdbc.")
        ]
        return cls(spark, dict.fromkeys(storage_keys, ""))


def _get_settings_with_prefix(
    prefix: str, settings: Mapping[str, str]
) -> dict[str, str]:
    return {
        name.removeprefix(prefix): value
        for name, value in settings.items()
        if name.startswith(prefix)
    }


def _parse_bool_setting(settings: Mapping[str, str], name: str, default: bool) -> bool:
    value = str(settings.get(name, default)).lower()
    if value not in ("true", "false"):
        raise ValueError(
            f"{SETTINGS_PREFIX}{name} must be true or false, not {value!r}."
        )
    return value == "true"
