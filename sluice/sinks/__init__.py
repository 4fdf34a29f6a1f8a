"""Writers: text part files, day folders, topics, databases and cell tables."""
