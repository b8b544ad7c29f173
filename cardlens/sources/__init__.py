"""Sources: card records, delivered card CSV files and plain CSV files."""

from cardlens.sources.card_records import canonical_cards, read_card_records, read_issued_cards, table_path

__all__ = ["canonical_cards", "read_card_records", "read_issued_cards", "table_path"]
