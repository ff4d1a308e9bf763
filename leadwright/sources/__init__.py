"""Reading landed tables and workbooks, header validation and written outputs."""
