"""End-to-end jobs: one function per report, taking the session and the tables folder."""
