"""Readers: tables, files, message-log dumps and wide-column cells."""
