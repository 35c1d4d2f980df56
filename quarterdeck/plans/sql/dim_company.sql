{dim_company}
