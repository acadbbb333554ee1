"""Named tables and views: declared targets, layouts, row filters and appends."""
