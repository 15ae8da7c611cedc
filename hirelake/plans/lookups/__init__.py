"""Jobs that read stored records: full scans, previews and lookups by id."""
