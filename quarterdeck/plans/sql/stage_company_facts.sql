{staged_facts}
