"""The clean CSV dialect: comma, header, quotes doubled, padding kept, empty text as an empty field.

Values may hold line breaks, so a file is read by one task; files are kept small for that.
"""

CLEAN_CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
    "encoding": "UTF-8",
    "multiLine": "true",
    "maxRecordsPerFile": "1000000",
}
