SELECT request_id, maturity, t1, t2 FROM ${priced_flows}
