"""Revenue reporting: invoices, the revenue ledger, accounts and recurring revenue."""
