"""DataFrame -> DataFrame steps. Each keeps the row count unless it says otherwise."""
