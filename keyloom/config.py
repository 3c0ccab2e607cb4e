"""Configuration for daily and backfill runs, parsed from a `name = value` file."""

import re
from configparser import ConfigParser
from configparser import Error as SyntaxProblem
from dataclasses import dataclass
from pkgutil import resolve_name

from keyloom.model import (
    BATCH_SIZE,
    INDEX_TABLE,
    INDEX_SUBJECT,
    MAX_CELL_BYTES,
    PROFILE_TARGET,
    PROFILE_TABLE,
)
from keyloom.operators.documents import ID_BASES
from keyloom.sources.delivery import FILES
from keyloom.sources.inputs import Source

_TABLE_PREFIX = "table."
_CONFIG_KEYS = {
    "source",
    "output",
    "sender",
    "catalog.hive",
    "index.enabled",
    "index.table",
    "index.target",
    "index.batch_size",
    "index.subject",
    "index.id_basis",
    "index.drop_repeats",
    "profile.enabled",
    "profile.table",
    "profile.target",
    "profile.batch_size",
    "profile.max_cell_bytes",
    "profile.strict",
}


class ConfigError(ValueError):
    """Raised for invalid configuration, before any output is written."""


@dataclass(frozen=True)
class IndexOptions:
    """Options for index loads.

    `id_basis` is "label" (used by existing indexes) or "value" for one id per value. `drop_repeats` also
    deduplicates documents that only become identical after cleaning. Documents conform to the latest schema
    for `subject`, are stored in `table`, and are delivered to `target` if a sender is configured.
    """

    batch_size: int = BATCH_SIZE
    id_basis: str = "label"
    drop_repeats: bool = False
    subject: str = INDEX_SUBJECT
    table: str = INDEX_TABLE
    target: str = INDEX_SUBJECT

    def __post_init__(self):
        _check_destination(self)
        if self.id_basis not in ID_BASES:
            raise ConfigError(
                f"the id basis must be one of {sorted(ID_BASES)}, got {self.id_basis!r}"
            )


@dataclass(frozen=True)
class ProfileOptions:
    """Options for profile loads.

    Records with an invalid number or an oversized value are quarantined; `strict` fails the load instead.
    """

    max_cell_bytes: int = MAX_CELL_BYTES
    strict: bool = False
    batch_size: int = BATCH_SIZE
    table: str = PROFILE_TABLE
    target: str = PROFILE_TARGET

    def __post_init__(self):
        _check_destination(self)


@dataclass(frozen=True)
class RunConfig:
    """Input and output settings for a run. Setting `index` or `profile` to None disables that output.

    `hive` enables the Hive metastore for resolving `catalog:` sources.
    """

    source: Source
    out: str
    index: IndexOptions | None
    profile: ProfileOptions | None
    sender: str | None = None
    hive: bool = False


def parse_config(text: str) -> RunConfig:
    """Parse and validate a configuration. A flag is enabled only if set to "true" (case-insensitive)."""
    settings = _parse_settings(text)
    if not settings:
        raise ConfigError("the configuration is empty")
    unknown_keys = [
        name
        for name in settings
        if name not in _CONFIG_KEYS and not name.startswith(_TABLE_PREFIX)
    ]
    if unknown_keys:
        raise ConfigError(f"unknown settings: {', '.join(unknown_keys)}")
    for name in ("source", "output"):
        if not settings.get(name):
            raise ConfigError(f"the configuration must set {name}")

    def get_bool(name: str) -> bool:
        return settings.get(name, "").lower() == "true"

    def get_int(name: str, default: int) -> int:
        try:
            return int(settings.get(name, default))
        except ValueError as error:
            raise ConfigError(f"{name} must be a whole number") from error

    def get_strings(prefix: str, *names: str) -> dict[str, str]:
        return {
            name: settings[f"{prefix}.{name}"]
            for name in names
            if f"{prefix}.{name}" in settings
        }

    tables = {
        name.removeprefix(_TABLE_PREFIX): value
        for name, value in settings.items()
        if name not in _CONFIG_KEYS
    }
    index = IndexOptions(
        get_int("index.batch_size", BATCH_SIZE),
        drop_repeats=get_bool("index.drop_repeats"),
        **get_strings("index", "id_basis", "subject", "table", "target"),
    )
    profile = ProfileOptions(
        get_int("profile.max_cell_bytes", MAX_CELL_BYTES),
        get_bool("profile.strict"),
        get_int("profile.batch_size", BATCH_SIZE),
        **get_strings("profile", "table", "target"),
    )
    if index.table == profile.table or index.target == profile.target:
        raise ConfigError("the two products need tables and targets of their own")
    return RunConfig(
        Source(settings["source"], tables),
        settings["output"],
        index if get_bool("index.enabled") else None,
        profile if get_bool("profile.enabled") else None,
        _validate_sender(settings.get("sender") or None),
        get_bool("catalog.hive"),
    )


def _check_destination(options: IndexOptions | ProfileOptions) -> None:
    if options.batch_size < 1:
        raise ConfigError(f"the batch size must be positive, got {options.batch_size}")
    for name in (options.table, options.target):
        if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", name):
            raise ConfigError(f"{name!r} cannot name a table or a target")


def _validate_sender(name: str | None) -> str | None:
    if name not in (None, FILES):
        try:
            resolve_name(name)
        except (ValueError, ImportError, AttributeError) as error:
            raise ConfigError(
                f"the sender {name!r} cannot be found: {error}"
            ) from error
    return name


def _parse_settings(text: str) -> dict[str, str]:
    parser = ConfigParser(delimiters=("=",), interpolation=None)
    try:
        parser.read_string("\n".join(["[run]", *map(str.strip, text.splitlines())]))
    except SyntaxProblem as error:
        raise ConfigError(f"the configuration is malformed: {error}") from error
    return dict(parser["run"])
