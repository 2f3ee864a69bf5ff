"""Typed readers for the stored tables and the contact feed."""

from pipewright.sources.tables import (  # re-exported for callers
    accounts, contact_events, contract_tiers, crm_contacts, deals, flatten_contacts,
    read_contacts, read_table, scorer_replies, table_path,
)

__all__ = [
    "accounts", "contact_events", "contract_tiers", "crm_contacts", "deals", "flatten_contacts",
    "read_contacts", "read_table", "scorer_replies", "table_path",
]
