{normalized_facts}
