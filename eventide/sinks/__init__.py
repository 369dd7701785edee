"""Writers: labelled result folders, text files and keyed upsert tables."""
