"""Pure DataFrame-to-DataFrame transformations, independent of paths, tables and the current time."""
