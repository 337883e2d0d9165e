"""End-to-end jobs: table loads, report exports and their bookkeeping."""
