"""Sources and sinks: text lines, delimited files, catalog tables, datasets and views."""

from .catalog import (
    backup_tables,
    check_emptiable,
    create_dataset,
    create_view,
    drop_dataset,
    empty_dataset,
    register_file_table,
    reset_dataset,
)
from .tables import (
    append_or_create,
    conform,
    create_table_as,
    insert_select,
    read_table_file,
    run_folder,
    snapshot,
    write_table,
    write_together,
)
from .text import parse_delimited, read_delimited, read_json_lines, read_lines, split_lines, write_lines

__all__ = [
    "append_or_create", "backup_tables", "check_emptiable", "conform", "create_dataset", "create_table_as",
    "create_view", "drop_dataset", "empty_dataset", "insert_select", "parse_delimited", "read_delimited", "read_json_lines", "read_lines",
    "read_table_file", "register_file_table", "reset_dataset", "run_folder", "snapshot",
    "split_lines", "write_lines", "write_table", "write_together",
]
