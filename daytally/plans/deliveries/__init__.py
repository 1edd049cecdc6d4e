"""Jobs that parse, validate and load CSV deliveries.

The jobs take a table of lines with `line_id`, `file_name`, `line_no`, `received_at` and `raw_line`.
"""
