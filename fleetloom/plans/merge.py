"""Merge job: incrementally update the keyed fact table and its dimensions without a full scan of the raw table."""

from fleetloom.plans.load import RawZone
from fleetloom.sources.folders import Folder
from fleetloom.warehouse.merge import KeyedFact
from fleetloom.warehouse.staging import stage_events


def merge_new_batches(zone: RawZone, fact: KeyedFact) -> list[str]:
    """Merge pending raw batches in name order and return their names.

    The merge is idempotent and each batch's marker is written afterwards, so the job can be interrupted at any point.
    """
    markers = Folder(zone.spark, f"{fact.warehouse_dir}/merged_batches")
    pending_batches = [
        batch for batch in zone.table.batches() if not markers.exists(batch)
    ]
    for batch in pending_batches:
        fact.merge(stage_events(zone.read_batch(batch)), batch)
        markers.mark(batch)
    return pending_batches
