"""CSV options under which every text survives being written and read back.

White space stays, quotes are doubled, backslashes are ordinary characters, and quoted values
may hold line breaks. Nulls are written as ``\\N``, which keeps them apart from empty texts. A file
with line breaks in values can't be split among readers, so none gets more than so many records.
"""

EXACT_TEXT = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quoteAll": "true",
    "escape": '"',
    "multiLine": "true",
    "nullValue": "\\N",
    "emptyValue": "",
    "maxRecordsPerFile": "250000",
}

#: For files of other makers, where an empty field means null: text untrimmed, quotes doubled.
UNTRIMMED = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "escape": '"'}
