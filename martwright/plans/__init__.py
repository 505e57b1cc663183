"""End-to-end warehouse loads: full, resumable, with a fallback source, or incremental."""
