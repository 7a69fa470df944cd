"""Writers: new-location writes, copies, replaced catalog tables, JSON Lines."""
