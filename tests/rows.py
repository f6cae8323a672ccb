"""Source row factories with valid defaults, so tests specify only the relevant fields."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from daybook.sources.schemas import SCHEMAS
from daybook.sources.warehouse import table_path

FREE_COUPON, HALF_COUPON = 1, 2

DEFAULT_LOOKUPS = {
    "channels": [
        (1, "Email", "Newsletter", "spring"),
        (2, "Social", "Video", "launch"),
    ],
    "geo_networks": [(1, "Aland"), (2, "Borland")],
    "coupons": [
        (0, None, None),
        (FREE_COUPON, "Gift", 100),
        (HALF_COUPON, "Half off", 50),
    ],
}


def moment(text: str | None) -> datetime | None:
    return datetime.fromisoformat(text) if text else None


def day(text: str | None) -> date | None:
    return date.fromisoformat(text) if text else None


def session(
    sessionid,
    session_date="2021-03-01",
    visitor="v1",
    country="Aland",
    key=None,
    loaded=None,
):
    date_key = int((session_date or "0").replace("-", "")) if key is None else key
    return (
        sessionid,
        visitor,
        country,
        day(session_date),
        date_key,
        moment(loaded or session_date or "2021-03-01"),
    )


def channel_row(sessionid, channel="Email", detail="spring", loaded="2021-03-01"):
    return (sessionid, channel, "Newsletter", detail, moment(loaded))


def make_signup(user_id, sessionid, signup_time="2021-03-01", loaded=None):
    return (
        user_id,
        sessionid,
        moment(signup_time),
        moment(loaded or signup_time or "2021-03-01"),
    )


def make_transaction(key, coupon_key, date_key, loaded="2021-03-01"):
    return (key, coupon_key, date_key, moment(loaded))


def make_invoice_version(
    invoice_number,
    key,
    start,
    end,
    amount_cents,
    *,
    version=0,
    status="paid",
    loaded=None,
):
    """Build an invoice version row in the billing system's format."""
    billing_period = day(start), day(end)
    return (
        100 * invoice_number + version,
        invoice_number,
        key,
        *billing_period,
        amount_cents,
        0,
        status,
        moment(loaded or start),
    )


def make_subscription(
    key,
    start="2021-03-01",
    end=None,
    *,
    paid=None,
    first_paid=None,
    recurring=None,
    platform="recurly",
    channel=1,
    geo=1,
    trial=False,
    first=True,
    plan_change=False,
    plan="solo_monthly",
):
    timestamps = map(moment, (start, end, first_paid or paid, paid))
    return (
        key,
        channel,
        geo,
        recurring,
        platform,
        *timestamps,
        trial,
        first,
        plan_change,
        plan,
    )


def append_source_file(data_dir: str | Path, table: str, rows: Sequence[tuple]) -> Path:
    """Append rows to a source table as a new Parquet file and return its path."""
    schema = to_arrow_schema(SCHEMAS[table])
    table_dir = Path(table_path(data_dir, table))
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    file_path = table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet"
    pq.write_table(arrow_table, file_path)
    return file_path


def write_tables(
    data_dir: Path, rows_by_table: Mapping[str, Sequence[tuple]], files: int = 1
) -> str:
    """Write all source tables. Omitted tables use `DEFAULT_LOOKUPS` or are left empty."""
    for table in SCHEMAS:
        rows = rows_by_table.get(table, DEFAULT_LOOKUPS.get(table, []))
        for part in range(files):
            append_source_file(data_dir, table, rows[part::files])
    return str(data_dir)
