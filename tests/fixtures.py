"""Small hand-written price documents and pages (all prices invented for the tests)."""

import datetime as dt
import json

T0 = dt.datetime(2026, 3, 1, 12, 0, 0, tzinfo=dt.timezone.utc)

AWS_DOCUMENT = {
    "products": {
        "K1": {"sku": "K1", "productFamily": "Compute Instance", "attributes": {
            "instanceType": "m5.xlarge", "location": "US East", "vcpu": "4", "memory": "16 GiB",
            "capacitystatus": "Used"}},
        "K2": {"sku": "K2", "productFamily": "Compute Instance", "attributes": {
            "instanceType": "m5.xlarge", "location": "US East", "vcpu": "4", "memory": "16 GiB",
            "capacitystatus": "Reserved"}},
        "K3": {"sku": "K3", "productFamily": "Compute Instance", "attributes": {
            "instanceType": "p3.8xlarge", "location": "US East", "vcpu": "32", "memory": "244 GiB",
            "gpu": "4"}},
        "K4": {"sku": "K4", "productFamily": "Compute Instance", "attributes": {
            "instanceType": "p4d.24xlarge", "location": "US East", "vcpu": "96", "memory": "1152 GiB",
            "gpu": "8"}},
        "K5": {"sku": "K5", "productFamily": "Compute Instance", "attributes": {
            "instanceType": "c5.2xlarge", "location": "US East", "vcpu": "8", "memory": "16 GiB"}},
        "D1": {"sku": "D1", "productFamily": "Storage", "attributes": {"location": "US East"}},
    },
    "terms": {"OnDemand": {
        "K1": {"t": {"priceDimensions": {"d1": {"pricePerUnit": {"USD": "0.192"}}}}},
        "K2": {"t": {"priceDimensions": {"d1": {"pricePerUnit": {"USD": "0.000"}}}}},
        "K3": {"t": {"priceDimensions": {"d1": {"pricePerUnit": {"USD": "12.24"}}}}},
        "K4": {"t": {"priceDimensions": {"d1": {"pricePerUnit": {"USD": "32.77"}},
                                          "d2": {"pricePerUnit": {"USD": "30.00"}}}}},
        "D1": {"t": {"priceDimensions": {"d1": {"pricePerUnit": {"USD": "0.10"}}}}},
    }},
}


def offer_files_rows():
    body = json.dumps(AWS_DOCUMENT)
    # A truncated upload, made up for the test: it must be quarantined, not fail the job.
    broken = body[: len(body) // 2]
    return [
        ("doc-1", "landing/aws/us-east-1/a.json", "us-east-1", T0, body),
        ("doc-2", "landing/aws/us-east-1/b.json", "us-east-1", T0, broken),
    ]


AZURE_PAGE = """<table>
<tr><th>Instance</th><th>vCPU(s)</th><th>RAM</th><th>Temporary storage</th><th>Pay as you go*</th><th>Spot(% Savings)</th></tr>
<tr><td>D4</td><td>4</td><td>16 GiB</td><td>100 GiB</td>
    <td><span data-amount='{"regional":{"us-east":0.2,"europe-west":0.23}}'>$-</span></td>
    <td><span data-amount='{"regional":{"us-east":0.04}}'>$-</span></td><td>surplus cell</td></tr>
<tr><td>M128</td><td>128</td><td>2,048 GiB</td><td>N/A</td>
    <td><span data-amount='{"regional":{"europe-west":16.0}}'>$-</span></td><td>N/A</td></tr>
</table>
<table>
<tr><th>Instance</th><th>Core</th><th>RAM</th><th>Temporary storage</th><th>GPU</th><th>Pay as you go</th><th>Spot(% Savings)</th></tr>
<tr><td>NC12</td><td>12</td><td>112 GiB</td><td>680 GiB</td><td>2X K80</td>
    <td><span data-amount='{"regional":{"us-east":1.8}}'>$-</span></td>
    <td><span data-amount='{"regional":{"us-east":0.36}}'>$-</span></td></tr>
</table>
<table><tr><th>Plan</th><th>Fee</th></tr><tr><td>Basic</td><td>Free</td></tr></table>
<p>End</p>"""

GCP_BASE = "https://cloud.google.com"

GCP_INDEX = """<div class="devsite-article-body">
<h3 data-text="Standard machine types">Standard</h3><p>Text</p><div><iframe src="/f/standard"></iframe></div>
<h3 data-text="N1 custom vCPUs and memory">Custom</h3><div><iframe src="/f/custom"></iframe></div>
<h2 data-text="GPU pricing">GPUs</h2><div><iframe src="/f/gpu"></iframe></div>
</div>"""

GCP_STANDARD = """<table>
<tr><th>Machine type</th><th>Virtual CPUs</th><th>Memory</th><th>Price (USD)</th><th>Preemptible price (USD)</th></tr>
<tr><td>n1-standard-1</td><td>1</td><td>3.75GB</td><td sc-hourly="$0.0475"></td><td sc-hourly="$0.01"></td></tr>
<tr><td>n1-standard-8</td><td>8</td><td>30GB</td><td sc-hourly="$0.38" lon-hourly="$0.49"></td><td sc-hourly="$0.08"></td></tr>
<tr><td>e2-standard-4</td><td>4</td><td>16GB</td><td sc-hourly="$0.134"></td><td sc-hourly="$0.04"></td></tr>
<tr><td>n1-ultramem-40</td><td>40</td><td>961GB</td><td default="Not available in this region"></td><td default="Not available in this region"></td></tr>
</table>"""

GCP_GPU = """<table>
<tr><th>Model</th><th>GPUs</th><th>GPU memory</th><th>GPU price (USD)</th><th>Preemptible GPU price (USD)</th></tr>
<tr><td rowspan="3">NVIDIA T4</td><td>1 GPU</td><td>16 GB</td><td rowspan="3" sc-hourly="$0.35 per GPU"></td><td rowspan="3" sc-hourly="$0.11 per GPU"></td></tr>
<tr><td>2 GPUs</td><td>32 GB</td></tr>
<tr><td>4 GPUs</td><td>64 GB</td></tr>
</table>"""

GCP_CUSTOM = """<table>
<tr><th>Item</th><th>On-demand price (USD)</th></tr>
<tr><td>Custom vCPUs</td><td sc-hourly="$0.033 / vCPU hour"></td></tr>
<tr><td>Custom Memory</td><td sc-hourly="$0.0045 / GB hour"></td></tr>
</table>"""


def page_rows():
    return [
        ("https://azure.example/linux/", "azure", AZURE_PAGE, T0),
        ("https://cloud.google.com/compute/all-pricing", "gcp", GCP_INDEX, T0),
        ("https://cloud.google.com/f/standard", "gcp", GCP_STANDARD, T0),
        ("https://cloud.google.com/f/gpu", "gcp", GCP_GPU, T0),
        ("https://cloud.google.com/f/custom", "gcp", GCP_CUSTOM, T0),
    ]


# The catalog those inputs give for the default regions (offer ids are labels).
CATALOG_CSV = """provider,offer_id,name,cpus,ram_gb,gpus,gpu_name,gpu_ram_gb,price_hr,spot_hr
AWS,a1,m5.xlarge,4,16,,,0,0.192,
AWS,a2,m5.xlarge,4,16,,,0,0,
AWS,a3,p3.8xlarge,32,244,4,V100,64,12.24,
AWS,a4,p4d.24xlarge,96,1152,8,,0,32.77,
AWS,a4b,p4d.24xlarge,96,1152,8,,0,30.00,
AWS,a5,c5.2xlarge,8,16,,,0,,
AZURE,z1,D4,4,16,,,,0.2,0.04
AZURE,z2,M128,128,2048,,,,,
AZURE,z3,NC12,12,112,2,K80,24,1.8,0.36
GCP,g1,n1-standard-1,1,3.75,,,,0.0475,0.01
GCP,g2,n1-standard-8,8,30,,,,0.38,0.08
GCP,g3,e2-standard-4,4,16,,,,0.134,0.04
GCP,g4,n1-standard-1 with GPU,1,3.75,1,NVIDIA T4,16,0.3975,0.12
GCP,g5,n1-standard-1 with GPU,1,3.75,2,NVIDIA T4,32,0.7475,0.23
GCP,g6,n1-standard-1 with GPU,1,3.75,4,NVIDIA T4,64,1.4475,0.45
GCP,g7,n1-standard-8 with GPU,8,30,1,NVIDIA T4,16,0.73,0.19
GCP,g8,n1-standard-8 with GPU,8,30,2,NVIDIA T4,32,1.08,0.30
GCP,g9,n1-standard-8 with GPU,8,30,4,NVIDIA T4,64,1.78,0.52"""
