"""Structured Streaming jobs that process extract records as they land.

Bills arrive weeks late and are corrected months later, and late records must never be dropped, so these jobs
cannot use watermarks. Bill state is therefore kept in warehouse tables, which can keep growing, rather than in
the state store, which should stay bounded.
"""
