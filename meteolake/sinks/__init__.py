"""Writers: report files, store exports and incrementally maintained tables."""
