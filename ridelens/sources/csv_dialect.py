"""CSV options compatible with RFC 4180 and spreadsheets. Spark's defaults trim whitespace and use backslash escapes."""

WRITE_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "emptyValue": "",
}

# Quoted fields may contain line breaks, so files are not splittable and each is read by a single task.
READ_OPTIONS = {"escape": '"', "multiLine": True}
