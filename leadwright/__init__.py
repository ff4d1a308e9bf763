"""Turn landed building-permit spreadsheets into routed, balanced, CRM-ready sales leads.

Subpackages:
  functions  Column expressions that clean and shape cells.
  sources    Reading landed tables and workbooks, header checks, written splits.
  operators  DataFrame operators: qualify, route, balance, layouts, delivery.
  plans      Jobs over a folder of landed tables, one per report or output.
  streaming  The same jobs run as files arrive, with checkpointed progress.
"""
