{company_state}
