"""Writers: topic publishing, JSON/text exports and keyed result tables."""
