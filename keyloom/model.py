"""Data model for the index and profile stores: source tables, attribute labels, field names and limits."""

from collections.abc import Mapping
from dataclasses import dataclass, field

# Default processing date for jobs.
DEFAULT_DAY = "20180528"

# Store limits: records per batch and bytes per cell value.
BATCH_SIZE = 10_000
MAX_CELL_BYTES = 20_971_520

# A value shared by more than this many keys under one label is too common to be an identifier.
MAX_HOLDERS = 10

INDEX_TABLE = "index_store"
INDEX_SUBJECT = "reverse_index"
ENTRY_COLUMNS = ("phonenum", "attriname", "attrivalue")
VALUE_COLUMNS = ("attriname", "attrivalue")
DOCUMENT_COLUMNS = (*ENTRY_COLUMNS, "id", "date")

PROFILE_TABLE = "cell_store"
CELL_KEY_COLUMNS = ("row_key", "family", "qualifier")
CELL_VERSION_COLUMNS = (*CELL_KEY_COLUMNS, "value", "ts")
PROFILE_TARGET = "profiles"

# The table that permanently records subscriber erasures, and its key column.
ERASURE_RECEIPTS = "erasure_receipts"
NUMBER = "subscriber_number"

# Maps each searchable column to its index label.
LABELS = {
    "imei": "imei",
    "imsi": "imsi",
    "idcard": "idNum",
    "bankcard": "bankCard",
    "platenum": "plateNum",
    "name": "Name",
    "wx": "weixinNick",
    "qq": "qq",
    "taobao": "taobaoNick",
    "weibo": "weiboNick",
    "email": "email",
}

# The fields of each record type, as named in the daily feeds.
DEVICE_FIELDS = ("imei", "imsi", "model", "dualsim", "screeninch")
SIGN_IN_FIELDS = ("site", "account", "digest", "failedtries", "locked")
PERSON_FIELDS = (
    "name",
    "gender",
    "age",
    "birth",
    "company",
    "address",
    "bankcard",
    "salary",
    "asset",
    "platenum",
    "vin",
    "idcard",
    "telephone",
)
ACCOUNT_FIELDS = (
    "qq",
    "wx",
    "weibo",
    "email",
    "jd",
    "alipay",
    "taobao",
    "website",
    "webaccount",
    "appname",
    "appaccount",
)

# The device fields included in change tracking.
TRACKED_DEVICE_FIELDS = ("imei", "imsi", "model")


@dataclass(frozen=True)
class Feed:
    """A source table, the profile column family it populates and the columns it contributes to the index.

    A daily feed has `phonenum`, `time` and `day`. A history table has `phonenum` in legacy
    formats, an `updatetime`, and different names for some fields, which `renames` maps to the
    daily feed names. The family is also the feed's subject in the schema registry.
    """

    table: str
    family: str
    fields: tuple[str, ...]
    also_indexed: tuple[str, ...] = ()
    renames: Mapping[str, str] = field(default_factory=dict, compare=False)
    is_history: bool = False

    @property
    def labels(self) -> dict[str, str]:
        """A mapping from the feed's searchable columns to their index labels."""
        columns = self.fields + self.also_indexed
        return {column: label for column, label in LABELS.items() if column in columns}

    @property
    def time_column(self) -> str:
        return "updatetime" if self.is_history else "time"


DAILY_HARDWARE = Feed("daily_hardware", "s_hardware", DEVICE_FIELDS)
DAILY_PASSWD = Feed("daily_passwd", "s_passwd", SIGN_IN_FIELDS)
DAILY_PROFILE = Feed("daily_profile", "s_profile", PERSON_FIELDS)
DAILY_VID = Feed("daily_vid", "s_vid", ACCOUNT_FIELDS)

RAW_PROFILE = Feed(
    "raw_profile",
    "s_profile",
    PERSON_FIELDS,
    is_history=True,
    also_indexed=("imei", "imsi"),
    renames={"capital": "asset", "carnum": "platenum", "id": "idcard"},
)
RAW_USERNAMES = Feed(
    "raw_usernames",
    "s_vid",
    ACCOUNT_FIELDS,
    is_history=True,
    renames={"webstite": "website", "appcount": "appaccount"},
)
RAW_USERNAMES2 = Feed(
    "raw_usernames2",
    "s_vid",
    ACCOUNT_FIELDS,
    is_history=True,
    renames={"appacount": "appaccount"},
)

DAILY_FEEDS = (DAILY_HARDWARE, DAILY_PASSWD, DAILY_PROFILE, DAILY_VID)
INDEXED_FEEDS = (DAILY_HARDWARE, DAILY_PROFILE, DAILY_VID)
ACCOUNT_HISTORY = (RAW_USERNAMES, RAW_USERNAMES2)
HISTORY = (RAW_PROFILE, *ACCOUNT_HISTORY)
