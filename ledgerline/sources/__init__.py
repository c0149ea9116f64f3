"""Typed loading of bank snapshots and writing of new ones."""

from ledgerline.sources.bank import Bank, SchemaMismatch, load_bank, normalise_codes
from ledgerline.sources.snapshot import new_snapshot_dir, output_root, write_table

__all__ = [
    "Bank",
    "SchemaMismatch",
    "load_bank",
    "new_snapshot_dir",
    "normalise_codes",
    "output_root",
    "write_table",
]
