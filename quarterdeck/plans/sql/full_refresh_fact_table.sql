{quarterly_facts}
