"""Row-by-row reference implementations of the warehouse's rules, used as a test oracle for the Spark code."""
