"""Writers: stored tables with merge semantics, model documents and text exports."""
