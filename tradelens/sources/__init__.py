"""Readers of the landed tables and writers of the stored star schema."""

from tradelens.sources.dataset import live_version, new_version, open_dataset, publish
from tradelens.sources.landed import (
    LANDED_SCHEMAS, read_bloc_members, read_concordance_file, read_country_codes,
    read_declared_payload_files, read_declared_payloads, read_document_lines, read_hs_reference,
    read_landed, read_product_codes, read_raw_flow_files, read_raw_flows, read_reference_payload,
    read_sitc_concordance, read_tech_doc_lines,
)
from tradelens.sources.stored import (
    STAR_FACTS, load_star, read_csv_table, read_star_table, write_csv_sorted, write_parquet, write_partitioned,
    write_year,
)

__all__ = [
    "live_version", "new_version", "open_dataset", "publish",
    "LANDED_SCHEMAS", "read_concordance_file", "read_declared_payload_files", "read_document_lines",
    "read_reference_payload", "load_star", "STAR_FACTS", "read_bloc_members", "read_country_codes",
    "read_declared_payloads", "read_hs_reference", "read_landed", "read_product_codes",
    "read_csv_table", "read_raw_flow_files", "read_raw_flows", "read_sitc_concordance", "read_star_table",
    "read_tech_doc_lines", "write_csv_sorted", "write_parquet", "write_partitioned", "write_year",
]
