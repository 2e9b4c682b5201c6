"""``python -m plantflow JOB --input PATH --output PATH`` starts one job; see ``--help``."""

import sys

from plantflow.plans.command_line import main

sys.exit(main())
