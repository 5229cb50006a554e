"""Helpers that write small staged CSV files for tests."""

from __future__ import annotations

import gzip
import os
import time

ORDERS_HEADER = "order_id,customer_id,order_date,status,channel,total_amount,shipping_cost"


def write_file(folder: str, name: str, text: str, gz: bool = False, crlf: bool = False) -> str:
    os.makedirs(folder, exist_ok=True)
    data = text.replace("\n", "\r\n") if crlf else text
    path = os.path.join(folder, name)
    raw = data.encode("utf-8")
    if gz:
        with gzip.open(path, "wb") as fh:
            fh.write(raw)
    else:
        with open(path, "wb") as fh:
            fh.write(raw)
    # Later writes must get a later modification time than earlier ones.
    time.sleep(0.01)
    return path


def orders_csv(rows: list[str]) -> str:
    return ORDERS_HEADER + "\n" + "".join(r + "\n" for r in rows)


def lookup_files(folder: str) -> None:
    """Small valid regions, categories and suppliers files (made up for the tests)."""
    write_file(folder, "regions.csv", "region_id,region_name,region_code\n1,Norte,N\n2,Sul,S\n")
    write_file(folder, "categories.csv",
               'category_id,category_name,category_description\n1,Games,"Jogos, consoles"\n')
    write_file(folder, "suppliers.csv", "supplier_id,supplier_name,contact_email,phone\n1,Loja A,a@x.example,00123\n")
