"""Repair batches that fail reconciliation because a snapshot contains duplicate ids."""

from pyspark.sql.functions import col

from ordermill.maintenance.upserts import CUSTOMER_PRECEDENCE, PRODUCT_PRECEDENCE
from ordermill.operators.frames import collect_batch_dates
from ordermill.operators.latest import greatest_per_key
from ordermill.plans.audit import reconcile
from ordermill.plans.batch import store_gold
from ordermill.plans.layers import (
    CUSTOMER_KEY,
    PRODUCT_KEY,
    normalize_as_raw,
    plan_silver_joins,
    build_sales_fact,
)
from ordermill.sources.inputs import Inputs
from ordermill.sources.lake import Lake
from ordermill.sources.storage import Journal
from ordermill.sources.tables import CUSTOMERS, PRODUCTS, SILVER


class StillDivergent(RuntimeError):
    """Raised when batches still fail reconciliation after deduplication and must be rerun."""


def repair_divergent_batches(lake: Lake) -> list[str]:
    """Rebuild Silver and Gold for batches that fail reconciliation and return their dates.

    Snapshots are deduplicated by id with the same precedence as the master tables. Raw, quarantine
    and all other batches are unchanged. A batch reconciles as soon as its Silver is rebuilt, so the
    dates are journaled first, which lets the next run complete an interrupted repair.
    """
    lake.require_root()
    journal = Journal(lake.root / "_journals/repair")
    pending_dates = (journal.last() or {"open": []})["open"]
    divergent_dates = _find_divergent_dates(lake, None)
    if not divergent_dates and not pending_dates:
        return []
    repair_dates = sorted({*divergent_dates, *pending_dates})
    journal.append({"open": repair_dates})
    raw = lake.raw_inputs(divergent_dates)
    lake.replace(
        SILVER,
        build_sales_fact(_deduplicate_snapshots(raw), blocks=plan_silver_joins(raw)),
        divergent_dates,
    )
    store_gold(lake, repair_dates)
    journal.append({"open": []})
    if failed_dates := _find_divergent_dates(lake, repair_dates):
        raise StillDivergent(
            f"these batches still do not reconcile: {', '.join(failed_dates)}"
        )
    return repair_dates


def _find_divergent_dates(lake: Lake, dates: list[str] | None) -> list[str]:
    return collect_batch_dates(
        reconcile(lake, dates).filter(col("conciliacao") != "OK"), column="data"
    )


def _deduplicate_snapshots(raw: Inputs) -> Inputs:
    customers = normalize_as_raw(raw.customers, CUSTOMERS)
    products = normalize_as_raw(raw.products, PRODUCTS)
    return raw._replace(
        customers=greatest_per_key(customers, CUSTOMER_KEY, CUSTOMER_PRECEDENCE),
        products=greatest_per_key(products, PRODUCT_KEY, PRODUCT_PRECEDENCE),
    )
