{staged_submissions}
