"""Launcher for spark-submit: run one tagstream report.

    spark-submit --py-files tagstream.zip run_report.py <report> <tables_dir> [--output PATH]

Same arguments as ``python -m tagstream``.
"""

import sys

from tagstream.__main__ import main

if __name__ == "__main__":
    sys.exit(main())
