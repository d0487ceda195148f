"""DataFrame-to-DataFrame transformations that do not read from sources or write to sinks."""
